-- with: _languages
-- The fifteen uncommon languages present in the most years.
SELECT CAST(rank AS INTEGER) AS rank, supported_language, years, first_year, total FROM top_uncommon
