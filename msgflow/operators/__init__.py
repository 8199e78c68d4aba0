"""Table operators: offsets, commits and lag (``offsets``), redelivery removal
(``dedupe``), payload validation (``validation``), parity counts (``counts``)
and delivery audits (``audit``)."""
