SELECT * FROM dim_dwellings_interior
