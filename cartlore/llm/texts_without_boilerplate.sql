-- Every document without the lines that ten or more sources share.
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), marked AS (
    SELECT *,
           regexp_matches(line, '[^\x20\x09-\x0D]') AND count(DISTINCT source) OVER (PARTITION BY line) >= 10 AS removed
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT removed), '') END AS text,
       count(line) AS n_lines,
       count(*) FILTER (WHERE removed) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
