-- uses: present_files
SELECT file_name, size_bytes, arrived_at FROM present_files
WHERE is_csv AND file_name NOT IN (SELECT _source_file FROM loans_raw)
