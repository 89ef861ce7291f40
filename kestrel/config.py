"""Dataset profiles: the column roles and settings each workflow uses.

A profile carries the defaults of the workflow (feature order, label,
fills, split, model settings, drift columns and threshold).  Jobs take a
profile so that column names stay parameters rather than literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TabularProfile:
    """Passenger survival: cleaned table, random forest, drift on Age/Fare."""

    # Numeric features in model order; Pclass is deliberately not a feature.
    numeric: tuple[str, ...] = ("Age", "SibSp", "Parch", "Fare", "FamilySize", "IsAlone")
    # Categorical features in model order, each string-indexed.
    categorical: tuple[str, ...] = ("Sex", "Embarked", "Title")
    label: str = "Survived"
    key: str = "PassengerId"
    embarked_fill: str = "S"
    fare_fill: float = 0.0
    train_fraction: float = 0.8
    seed: int = 42
    num_trees: int = 100
    max_depth: int = 5
    drift_features: tuple[str, ...] = ("Age", "Fare")
    drift_threshold: float = 0.2
    # (feature, threshold) pairs for features that need one of their own.
    drift_thresholds: tuple[tuple[str, float], ...] = ()
    model_name: str = "passenger_survival_rf"
    experiment: str = "survival"
    serving_stage: str = "Staging"

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + [f"{c}_idx" for c in self.categorical]


@dataclass(frozen=True)
class ImageProfile:
    """Digit images: decoded IDX pairs, multinomial logistic regression."""

    label: str = "label"
    max_iter: int = 10
    model_name: str = "digit_logit"
    experiment: str = "digits"
    train_set: str = "train"
    test_set: str = "test"
    extra: dict = field(default_factory=dict)


PROFILES = {"tabular": TabularProfile, "image": ImageProfile}


def profile(name: str):
    """Return the profile called ``name``; an unknown name is a ValueError."""
    if name not in PROFILES:
        raise ValueError(f"unknown dataset profile {name!r}; expected one of {sorted(PROFILES)}")
    return PROFILES[name]()
