-- The usable layouts with the ground that belongs to one sheet.
SELECT
    *,
    (width_mm - overlap_mm) * map_scale / 1000 AS w,
    (height_mm - overlap_mm) * map_scale / 1000 AS h
FROM layouts
WHERE isfinite(width_mm) AND isfinite(height_mm) AND isfinite(overlap_mm) AND isfinite(map_scale)
    AND map_scale > 0 AND overlap_mm >= 0 AND overlap_mm < width_mm AND overlap_mm < height_mm
