-- Each trimmed, upper-cased owner name with its first-named party, as written and as compared.
WITH names AS (
    SELECT DISTINCT upper(trim(owner_name, ' ')) AS name,
           'LLC|LLP|LP|INC|INCORPORATED|CORP|CORPORATION|CO|COMPANY|LTD|LIMITED|PLLC' AS legal,
           '\SLC|L\SC|LL\S|\SNC|I\SC|IN\S' AS mistyped
    FROM parcel_records
), parsed AS (
    SELECT name,
           ' (' || legal || '|ASSOCIATES|ASSOCIATION|BANK|CHURCH|DEVELOPMENT|FUND|GROUP|HOLDINGS'
               || '|HOMES|INVESTMENTS|PARTNERS|PROPERTIES|REALTY|RENTALS|TRUST|VENTURES)( |$)'
               AS firm_mark,
           regexp_split_to_array(
               trim(regexp_replace(
                   translate(strip_accents(name), '.''’', ''), '[^\pL\pN&;/]+', ' ', 'g')),
               ' ?[&;/] ?| AND | ET (?:AL|UX)\b ?') AS parties,
           CASE WHEN contains(parties[1], ' ') OR NOT contains(parties[-1], ' ') THEN parties[1]
                WHEN regexp_matches(parties[-1], firm_mark) THEN array_to_string(parties, ' ')
                ELSE parties[1] || ' ' || split_part(parties[-1], ' ', -1) END AS party,
           regexp_matches(party, firm_mark || '| \S+ \S+ (' || mistyped
               || '|\SRUST|T\SUST|TR\SST|TRU\ST|TRUS\S)$') AS is_firm,
           '( (' || legal || '|' || mistyped || '))+$' AS ending
    FROM names
)
SELECT name,
       coalesce(nullif(trim(if(is_firm, regexp_replace(party, ending, ''), party)), ''), name)
           AS spelling,
       if(is_firm, spelling, array_to_string(list_sort(string_split(spelling, ' ')), ' ')) AS key
FROM parsed
