"""Line-level costing: selection of settled lines, valuation and reporting."""
