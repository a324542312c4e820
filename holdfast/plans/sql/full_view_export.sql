SELECT * FROM full_view
