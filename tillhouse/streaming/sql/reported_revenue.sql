round(sum(total_gtq::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE
