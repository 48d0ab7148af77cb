-- uses: checked_files
SELECT download_id, run_id, file_name, reason FROM checked_files WHERE reason IS NOT NULL
