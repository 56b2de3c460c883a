SELECT * FROM dim_property
