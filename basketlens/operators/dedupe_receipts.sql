SELECT * FROM receipts_kept
