"""Models fitted to the incident records. Predictive models use a time-based train/test split."""

import warnings
from datetime import date

# Records before this date are used for training; the rest are held out for evaluation.
TRAINING_END = date(2023, 1, 1)


def warn_if_not_converged(converged: bool, model_name: str, max_passes: int) -> None:
    """Warn if a fit stopped before converging, in which case raising `max_passes` may help."""
    if not converged:
        warnings.warn(
            f"the {model_name} has not converged in {max_passes} passes", stacklevel=3
        )
