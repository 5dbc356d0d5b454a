-- The communes that can be cut, with their box.
SELECT c.* EXCLUDE (geom), xmin, ymin, xmax, ymax, xmax - xmin AS width, ymax - ymin AS height
FROM communes c JOIN outlines ON source = 'communes' AND id = commune_code
WHERE status = 'sound'
