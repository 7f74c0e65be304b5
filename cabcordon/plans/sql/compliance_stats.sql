SELECT count(*) AS total_entering, sum(paid::INT)::BIGINT AS compliant_trips FROM entries
