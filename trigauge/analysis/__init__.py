"""Analysis of recorded trials: calibration, scoring, selection and reports."""
