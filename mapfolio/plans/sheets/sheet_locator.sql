WITH {outlines}, {sheets}
SELECT
    page.gid, drawn.gid AS other_gid, perimeter_id, page.num, drawn.num AS other_num,
    page.gid = drawn.gid AS is_current, frame_xmin, frame_ymin, frame_xmax, frame_ymax
FROM stored_sheets page JOIN sheets drawn USING (perimeter_id)
