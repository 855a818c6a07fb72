"""Job plans: the sales model and reports, students, gradebook and variants."""
