SELECT * REPLACE (total_gtq::DOUBLE AS total_gtq) FROM ($clean_sales)
