-- with: _overall_info
-- General information per game: store date parsed, studios joined with ', '.
SELECT * FROM overall_info
