-- Part files directly inside /data/raw-logs/, with their sizes.
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length
FROM landed_files
WHERE regexp_replace(path, '[^/]*$', '') = '/data/raw-logs/'
  AND starts_with(regexp_extract(path, '[^/]*$'), 'part-')
  AND ends_with(regexp_extract(path, '[^/]*$'), '.parquet')
