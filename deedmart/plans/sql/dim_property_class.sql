SELECT * FROM dim_property_class
