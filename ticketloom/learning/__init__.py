"""Models trained on tickets: label classification, forecasting, customer segmentation and topic modelling."""
