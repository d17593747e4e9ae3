"""The campaign-finance jobs, built from the operators in ``flowlens.operators``."""
