-- The cells of the cut with the area in each. What is left of a zero after rounding is no area.
WITH {cut_cells},
boxed_edges AS (
    SELECT c AS k, west, south, east, north, x0, y0, x1, y1, sense
    FROM cut_cells c JOIN cut_edges e ON e.cut = c.cut
    WHERE greatest(y0, y1) >= south AND least(y0, y1) <= north
),
{inside_areas}
SELECT k.*, inside_m2 > 1e-6 AS kept, if(kept, inside_m2, 0) AS area_m2 FROM inside_areas
