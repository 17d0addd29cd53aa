-- with: _collection_run
-- White-space separated words of game names, case and punctuation kept, minus the title stop words.
, words AS (
    SELECT unnest(regexp_split_to_array(name, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS word FROM overall WHERE name IS NOT NULL
)
SELECT word, count(*) AS count
FROM words
WHERE word <> ''
  -- title words always left out, compared exactly
  AND word NOT IN ('The', '-', 'Playtest', 'A', '&', 'Of', ':', 'Collector''s', 'To', 'In', 'Edition', 'I')
GROUP BY word
