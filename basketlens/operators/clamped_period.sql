SELECT greatest(TIMESTAMP '2010-01-01', (SELECT min(transaction_datetime) FROM receipts)) AS period_start, least((SELECT analysis_formation FROM analysis_date), (SELECT max(transaction_datetime) FROM receipts)) AS period_end
