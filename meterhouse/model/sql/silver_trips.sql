WITH raw AS ${raw_landing}
SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'bad_.*|.*_issue|copy_no.*|clean|resolves|zones')
FROM ${numbered_copies}
WHERE copy_no = 1 AND resolves
