SELECT row_no, day_text FROM reports
