"""Models trained on sales data: price indexes, price and type prediction, segmentation and forecasting."""
