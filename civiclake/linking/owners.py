"""Entity resolution for owner names that refer to the same person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import null_to_zero
from civiclake.functions.text import (
    is_not_blank,
    normalize_whitespace,
    upper_trimmed,
    strip_accents,
)
from civiclake.operators.components import with_component
from civiclake.operators.joins import lookup_join
from civiclake.operators.ranking import max_row_per_group
from civiclake.operators.similarity import find_similar_pairs
from civiclake.operators.stacking import union_by_name
from civiclake.plans.current import current_parcels
from civiclake.session import run_actions_concurrently
from civiclake.sources.scratch import materialize

# Legal-form suffixes and other keywords that identify a company name.
LEGAL_FORMS = (
    "LLC LLP LP INC INCORPORATED CORP CORPORATION CO COMPANY LTD LIMITED PLLC".split()
)
COMPANY_KEYWORDS = (
    "ASSOCIATES ASSOCIATION BANK CHURCH DEVELOPMENT FUND GROUP HOLDINGS HOMES INVESTMENTS "
    "PARTNERS PROPERTIES REALTY RENTALS TRUST VENTURES"
).split()

# Maximum edit distance at which two spellings on the same parcel are treated as one owner.
MAX_VARIANT_EDITS = 2
# Company names at least this long are unlikely to be one edit apart by chance.
MIN_DISTINCTIVE_LENGTH = 16
# A word is treated as a typo of a similar word that occurs in names at least this many times as often.
MIN_TYPO_FREQUENCY_RATIO = 8


def _single_substitution_pattern(*words: str) -> str:
    return "|".join(
        rf"{word[:i]}\S{word[i + 1:]}" for word in words for i in range(len(word))
    )


_LEGAL_SUFFIX_PATTERN = (
    rf"(?: (?:{'|'.join(LEGAL_FORMS)}|{_single_substitution_pattern('LLC', 'INC')}))+$"
)
_COMPANY_PATTERN = rf" (?:{'|'.join(LEGAL_FORMS + COMPANY_KEYWORDS)})(?: |$)"
# Require three words before a mistyped suffix to avoid misclassifying a person as a company.
_MISTYPED_COMPANY_PATTERN = (
    rf" \S+ \S+ (?:{_single_substitution_pattern('LLC', 'INC', 'TRUST')})$"
)


def build_owner_portfolios(parcels: DataFrame) -> DataFrame:
    """Merge similar owner spellings on the same parcel and aggregate each owner's current holdings.

    Each portfolio is named after its lexicographically smallest spelling. Portfolios whose parcels
    have all been sold are retained with zero totals.
    """
    spelling = upper_trimmed("owner_name").alias("spelling")
    parcel_spellings = materialize(
        parcels.where(is_not_blank("parcel_id", "owner_name"))
        .select("parcel_id", spelling)
        .distinct()
    )
    holdings = (
        current_parcels(parcels, "owner_name", "total_appraised_value")
        .where(is_not_blank("owner_name"))
        .select(
            spelling,
            F.lit(1).alias("parcels"),
            F.col("total_appraised_value").alias("value"),
        )
    )
    totals_by_spelling = (
        union_by_name([parcel_spellings.select("spelling"), holdings])
        .groupBy("spelling")
        .agg(F.count("parcels").alias("parcels"), F.sum("value").alias("value"))
    )
    return (
        with_component(
            totals_by_spelling,
            "spelling",
            _build_spelling_variant_edges(parcel_spellings),
        )
        .groupBy("component")
        .agg(
            F.min("spelling").alias("owner"),
            F.count("*").alias("spellings"),
            F.sum("parcels").alias("parcels"),
            null_to_zero(F.sum("value")).alias("appraised_value"),
        )
        .drop("component")
    )


def parse_owners(df: DataFrame) -> DataFrame:
    """Add ``owner_kind``, ``co_owners``, ``owner_key`` and ``spelling`` parsed from ``owner_name``.

    The key is the first listed party, uppercased and stripped of accents, punctuation and legal
    suffixes. Tokens in personal names are sorted so that "Doe, Jane" matches "Jane Doe".
    ``spelling`` is the same value in the original token order, which typo detection needs.
    """
    normalized_name = F.translate(strip_accents(F.upper("owner_name")), ".'’", "")
    cleaned_name = normalize_whitespace(
        F.regexp_replace(normalized_name, r"[^\p{L}\p{N}&;/]+", " ")
    )
    parties = F.col("_parties")
    party = F.col("_party")
    is_company = F.col("_is_firm")
    # In "Ash & Oak Holdings" the ampersand is part of a single company name.
    is_single_company = ~parties[0].contains(" ") & F.element_at(parties, -1).rlike(
        _COMPANY_PATTERN
    )
    # In "Jane & John Doe" the first party shares the surname of the last.
    surname = F.when(
        ~parties[0].contains(" ") & F.element_at(parties, -1).contains(" "),
        F.substring_index(F.element_at(parties, -1), " ", -1),
    )
    first_party = F.concat_ws(" ", parties[0], surname)
    base_name = F.trim(
        F.when(
            is_company, F.regexp_replace(party, _LEGAL_SUFFIX_PATTERN, "")
        ).otherwise(party)
    )
    sorted_words = F.array_join(F.sort_array(F.split("spelling", " ")), " ")
    return (
        df.withColumn(
            "_parties", F.split(cleaned_name, r" ?[&;/] ?| AND | ET (?:AL|UX)\b ?")
        )
        .withColumn(
            "_party",
            F.when(is_single_company, F.array_join(parties, " ")).otherwise(
                first_party
            ),
        )
        .withColumn(
            "_is_firm",
            party.rlike(_COMPANY_PATTERN) | party.rlike(_MISTYPED_COMPANY_PATTERN),
        )
        .withColumn(
            "spelling",
            F.when(base_name != "", base_name).otherwise(F.col("owner_name")),
        )
        .select(
            *df.columns,
            F.when(is_company, "firm").otherwise("person").alias("owner_kind"),
            F.when(is_single_company, 0)
            .otherwise(F.size(parties) - 1)
            .alias("co_owners"),
            F.when(is_company, F.col("spelling"))
            .otherwise(sorted_words)
            .alias("owner_key"),
            "spelling",
        )
    )


def resolve_entities(parcels: DataFrame) -> DataFrame:
    """Resolve each raw owner name to a person or company entity.

    Names with the same key (see :func:`parse_owners`) are one entity. Others are linked if they
    are similar and appear on the same parcel, or if one is a likely typo of the other. Relatives
    whose names differ by one letter are not merged, as long as both names are common.

    ``entity`` is the entity's name with the most parcels, and ``entity_names`` counts its name
    variants. ``parcels`` counts the parcels ever recorded under the row's ``owner_name``.
    """
    parcel_id = F.when(is_not_blank("parcel_id"), F.col("parcel_id")).alias("parcel_id")
    owner_parcels = parcels.where(is_not_blank("owner_name")).select(
        "owner_name", parcel_id
    )
    parsed_owners = materialize(parse_owners(owner_parcels.distinct()))
    owner_columns = parsed_owners.drop("parcel_id").columns
    names = materialize(
        parsed_owners.groupBy(owner_columns).agg(F.count("parcel_id").alias("parcels"))
    )

    parcel_spellings = parsed_owners.select("parcel_id", "spelling").dropna().distinct()
    edge_dfs = run_actions_concurrently(
        parcels.sparkSession,
        lambda: _build_spelling_variant_edges(parcel_spellings),
        lambda: _build_typo_edges(names),
        lambda: _build_word_order_edges(names),
    )
    resolved = with_component(names, "spelling", union_by_name(edge_dfs))
    name_sort_key = F.struct(
        (-F.col("parcels")).alias("rank"), "co_owners", "owner_name"
    )
    entities = resolved.groupBy("component").agg(
        F.min(name_sort_key)["owner_name"].alias("entity"),
        F.count("*").alias("entity_names"),
    )
    return lookup_join(resolved, entities, ["component"], ["owner_name"]).select(
        *names.drop("spelling").columns, "entity", "entity_names"
    )


def _build_spelling_variant_edges(parcel_spellings: DataFrame) -> DataFrame:
    """Link similar spellings within a parcel, given distinct (``parcel_id``, ``spelling``) rows."""
    spelling_counts = parcel_spellings.groupBy("parcel_id").agg(
        F.min("spelling").alias("spelling"), F.count("*").alias("spellings")
    )
    single_spelling_parcels = spelling_counts.where(F.col("spellings") == 1)
    candidates = materialize(
        parcel_spellings.join(
            single_spelling_parcels, ["parcel_id", "spelling"], "left_anti"
        )
    )
    return _as_edges(
        find_similar_pairs(candidates, ["parcel_id"], "spelling", MAX_VARIANT_EDITS)
    )


def _build_word_order_edges(names: DataFrame) -> DataFrame:
    """Link each spelling to the lexicographically smallest one with the same ``owner_key``."""
    min_spellings = names.groupBy("owner_key").agg(F.min("spelling").alias("match"))
    return _as_edges(
        names.select("owner_key", "spelling")
        .distinct()
        .join(min_spellings, "owner_key")
    )


def _build_typo_edges(names: DataFrame) -> DataFrame:
    """Link spellings that are one edit apart when the difference is likely a typo."""
    spellings = materialize(
        names.groupBy("spelling").agg(
            F.bool_or(F.col("owner_kind") == "firm").alias("is_firm")
        )
    )
    spelling_words = F.split("spelling", " ")
    match_words = F.split("match", " ")
    words = spellings.select(F.explode(spelling_words).alias("word"))
    word_counts = materialize(words.groupBy("word").count())
    symmetric_pairs = F.array(
        F.array("spelling", "match"), F.array("match", "spelling")
    )
    # "Fund 2" and "Fund 3", or "Fund II" and "Fund III", are separate companies, not typos.
    is_numbered_variant = F.concat_ws(" ", "own_word", "other_word").rlike(
        r"\d|\b(?:[IVX]+|\p{L})\b"
    )
    candidate_pairs = materialize(
        find_similar_pairs(spellings, [], "spelling", max_edits=1)
        .select(F.explode(symmetric_pairs).alias("pair"))
        .select(F.col("pair")[0].alias("spelling"), F.col("pair")[1].alias("match"))
        .withColumn("own_word", F.get(F.array_except(spelling_words, match_words), 0))
        .withColumn("other_word", F.get(F.array_except(match_words, spelling_words), 0))
        .where(~is_numbered_variant)
    )
    is_distinctive = F.col("is_firm") & (F.length("spelling") >= MIN_DISTINCTIVE_LENGTH)
    distinctive_pairs = candidate_pairs.join(
        spellings.where(is_distinctive), "spelling", "left_semi"
    )
    pairs_with_counts = candidate_pairs
    for word_col, count_col in (
        ("own_word", "own_usage"),
        ("other_word", "other_usage"),
    ):
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            word_counts.toDF(word_col, count_col),
            [word_col],
            ["spelling", "match"],
        )
    typo_pairs = pairs_with_counts.where(
        F.col("other_usage") >= MIN_TYPO_FREQUENCY_RATIO * F.col("own_usage")
    )
    # Keep only the most likely correction so a typo cannot transitively merge two real names.
    corrections = max_row_per_group(typo_pairs, ["spelling"], ["other_usage", "match"])
    return _as_edges(union_by_name([distinctive_pairs, corrections]))


def _as_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("spelling").alias("one"), F.col("match").alias("other"))
