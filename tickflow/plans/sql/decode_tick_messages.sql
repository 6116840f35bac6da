WITH /*good_ticks*/
SELECT * FROM good
