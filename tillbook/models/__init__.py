"""Classification, forecasting, segmentation and scoring jobs trained on historical bills."""
