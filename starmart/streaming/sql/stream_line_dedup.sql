SELECT DISTINCT * EXCLUDE (l_shipmode, l_comment, loaded_at) FROM src_lineitem
