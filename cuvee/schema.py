"""Column vocabulary of the lab's sample tables."""

from __future__ import annotations

# The eleven lab measurements, in the column order of the lab's export files.
MEASUREMENTS: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
)

# Slot order of the feature vector; a saved model depends on it.
FEATURE_ORDER: tuple[str, ...] = (
    "alcohol",
    "sulphates",
    "pH",
    "density",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "chlorides",
    "residual_sugar",
    "citric_acid",
    "volatile_acidity",
    "fixed_acidity",
)

# Header names of the lab's export files, in file order, with the quality score last.
LAB_HEADER: tuple[str, ...] = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)

# Renames from the lab's spaced header names to the training names.
LAB_RENAMES: dict[str, str] = {
    "fixed acidity": "fixed_acidity",
    "volatile acidity": "volatile_acidity",
    "citric acid": "citric_acid",
    "residual sugar": "residual_sugar",
    "chlorides": "chlorides",
    "free sulfur dioxide": "free_sulfur_dioxide",
    "total sulfur dioxide": "total_sulfur_dioxide",
    "density": "density",
    "pH": "pH",
    "sulphates": "sulphates",
    "alcohol": "alcohol",
    "quality": "label",
}

QUALITY = "quality"
LABEL = "label"

# The panel score is a whole number in this range.
LABEL_LOW = 1
LABEL_HIGH = 10

# Data set name -> warehouse table.
SPLIT_TABLES: dict[str, str] = {
    "train": "train_samples",
    "validation": "validation_samples",
    "test": "test_samples",
}
