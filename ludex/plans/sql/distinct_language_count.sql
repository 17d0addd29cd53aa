-- with: _languages
-- Distinct non-null language names after alias repair.
SELECT count(DISTINCT supported_language) AS distinct_languages FROM languages
