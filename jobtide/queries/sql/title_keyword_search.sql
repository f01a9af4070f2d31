-- with listings
-- with folded
SELECT phrase, list_id, subject, company_name, region
FROM listings
JOIN folded ON text = subject
JOIN (VALUES ('tai xe'), ('ke toan'), ('lap trinh vien'), ('ca dem')) AS phrases(phrase)
  ON regexp_matches(key, '\b' || phrase || '\b')
