SELECT row_no, lat_lon FROM reports
