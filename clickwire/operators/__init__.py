"""DataFrame operators: payload codecs, CSV records and dense numbering."""
