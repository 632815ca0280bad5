SELECT
    upload_id, delivery_no, raw_file,
    md5(file_bytes) AS md5,
    octet_length(file_bytes) AS size_bytes
FROM inbox_files
