"""DataFrame -> DataFrame operators used by the jobs in ``recinto.plans``."""
