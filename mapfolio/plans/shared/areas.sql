-- The area of each sound outline.
SELECT source, id, sum(swept * sense) AS area_m2 FROM edges GROUP BY ALL
