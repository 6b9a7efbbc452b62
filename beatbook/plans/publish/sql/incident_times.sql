SELECT row_no, date_text, occurred_at FROM reports
