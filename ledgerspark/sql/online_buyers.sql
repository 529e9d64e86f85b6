-- Distinct online buyer names ignoring case and accents, spelled as on the lowest id.
WITH s AS (SELECT buyer_name, min(id) AS first_id FROM online_sales GROUP BY buyer_name)
SELECT arg_min(buyer_name, first_id) AS name FROM s GROUP BY lower(strip_accents(buyer_name))
