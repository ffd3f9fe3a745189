SELECT key_prefix, object_key, strlen(csv_text) AS size_bytes
FROM source_files
JOIN (VALUES (''), ('2022-03-22'), ('2022-04'), ('2022-05-17/'), ('missing/')) prefixes(key_prefix)
  ON starts_with(object_key, key_prefix)
