"""Models trained on the earthquake catalogue. Predictive models hold out the last year."""
