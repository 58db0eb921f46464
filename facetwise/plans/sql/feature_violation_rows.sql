WITH checked AS ($present_features)
FROM ($violations)
