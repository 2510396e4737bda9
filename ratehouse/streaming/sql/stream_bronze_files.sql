SELECT f.series_name, f.source_file, count(DISTINCT r.upload_id) AS sound_uploads,
       count(*) FILTER (r.upload_id IS NULL) AS refused_uploads, count(data) AS offered_records,
       count(DISTINCT data) AS stored_records, max(f.uploaded_at) AS last_uploaded_at
FROM raw_files f LEFT JOIN ${sound_records} r ON r.upload_id = f.upload_id
GROUP BY ALL
