('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'null', 'NULL', 'nan', 'NaN', '-nan', 'None', '1.#IND')
