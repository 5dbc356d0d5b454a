WITH {outlines}, {edges},
cut_edges AS (
    SELECT
        struct_pack(id, turned) AS cut, *,
        if(turned, 4078.125, 5425)::DOUBLE AS w, if(turned, 5425, 4078.125)::DOUBLE AS h
    FROM (SELECT *, unnest([false, true]) AS turned FROM edges WHERE source = 'communes')
),
{sheet_counts}
SELECT
    cut.id AS commune_code,
    max(sheets) FILTER (NOT cut.turned) AS landscape_sheets,
    max(sheets) FILTER (cut.turned) AS portrait_sheets,
    if(portrait_sheets < landscape_sheets, 'portrait', 'landscape') AS orientation,
    greatest(landscape_sheets - portrait_sheets, 0) AS sheets_saved
FROM sheet_counts
GROUP BY cut.id
