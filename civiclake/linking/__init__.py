"""Record linkage and entity resolution for addresses, owners and request identifiers."""
