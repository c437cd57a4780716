"""Models trained on payments data: customer segmentation, risk scoring, tariff estimation and forecasting."""
