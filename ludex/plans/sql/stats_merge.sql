-- with: _collection_run
-- Statistics attached to each deduplicated document (every type); games without statistics stay.
, deduped AS (
    SELECT doc_appid AS steam_appid, json_extract_string(data, '$.name') AS name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_appid ORDER BY landed_at, appid) AS rn
        FROM stored WHERE doc_appid IS NOT NULL
    )
    WHERE rn = 1
)
SELECT d.steam_appid, d.name, s.positive, s.negative, s.owners, s.median_forever, s.median_2weeks, s.ccu, s.tags
FROM deduped d LEFT JOIN stats s ON d.steam_appid = s.steam_appid
