SELECT row_no, epoch(occurred_at)::BIGINT AS epoch_seconds, day_text, lat_lon FROM reports
