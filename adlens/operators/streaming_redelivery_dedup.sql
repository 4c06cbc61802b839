-- Each distinct activity row once.
SELECT DISTINCT * FROM site_activities
