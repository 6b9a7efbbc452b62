SELECT * FROM incidents WHERE community_area IS NOT NULL
