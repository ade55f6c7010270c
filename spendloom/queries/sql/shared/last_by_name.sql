-- Per feed and raw key, a line of the greatest file name.
SELECT * FROM $input
QUALIFY row_number() OVER (PARTITION BY feed, date, name ORDER BY file_name DESC) = 1
