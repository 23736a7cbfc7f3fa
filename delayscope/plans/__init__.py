"""Reports, evaluations and the runnable jobs built from the operators."""
