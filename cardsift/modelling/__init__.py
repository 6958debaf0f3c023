"""Model training and scoring on the feature table: splitting, scaling, oversampling, classifiers and persistence."""
