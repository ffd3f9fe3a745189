WITH {{dated_files}},
{{checked_lines}}
SELECT dated_files.source_date,
       count(DISTINCT object_key) AS files,
       count(reason) AS rejected_lines,
       count(line_no) - count(reason) AS bars,
       count(DISTINCT isin) FILTER (reason IS NULL) AS instruments,
       coalesce(sum(try_cast(traded_volume AS BIGINT)) FILTER (reason IS NULL), 0)::BIGINT AS traded_volume
FROM dated_files LEFT JOIN checked_lines USING (object_key)
GROUP BY dated_files.source_date
