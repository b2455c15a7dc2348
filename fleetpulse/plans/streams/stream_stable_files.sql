SELECT * FROM $stable_files WHERE status != 'pending'
