-- The sound communes, each to be cut in the standard layout.
SELECT id AS cut, 5425::DOUBLE AS w, 4078.125::DOUBLE AS h, * FROM edges WHERE source = 'communes'
