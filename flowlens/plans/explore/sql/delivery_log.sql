SELECT received_at AS delivered_at, dataset, file_id, file_name FROM source_files
