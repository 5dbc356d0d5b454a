WITH {outlines}, {edges}, {borders}
SELECT b.*, coalesce(own.region_code = other.region_code, false) AS same_region
FROM borders b
JOIN communes own USING (commune_code)
JOIN communes other ON other.commune_code = neighbour_code
