-- with normalised
SELECT * FROM ingested
