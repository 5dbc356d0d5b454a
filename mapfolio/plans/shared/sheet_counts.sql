-- The number of sheets of each cut.
WITH {cell_areas}
SELECT cut, count(*) AS sheets FROM cell_areas WHERE kept GROUP BY cut
