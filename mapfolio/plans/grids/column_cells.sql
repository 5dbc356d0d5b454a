WITH {outlines}, {edges}, {cut_edges}, {cell_areas}
SELECT
    cut AS perimeter_id, band_row, band_col, origin,
    if(origin = 'cell', west, NULL) AS cell_xmin, if(origin = 'cell', east, NULL) AS cell_xmax,
    area_m2, kept
FROM cell_areas
