SELECT row_no, id, community_area, community FROM paired_reports
