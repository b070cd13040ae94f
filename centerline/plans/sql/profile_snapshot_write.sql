SELECT profile_id, coalesce(CAST(CenterName AS VARCHAR), '') AS CenterName, coalesce(CAST(Country AS VARCHAR), '') AS Country, coalesce(CAST(Address AS VARCHAR), '') AS Address, coalesce(CAST(Phone AS VARCHAR), '') AS Phone, coalesce(CAST(ContactPerson AS VARCHAR), '') AS ContactPerson, coalesce(CAST(CommunicationPreference AS VARCHAR), '') AS CommunicationPreference, coalesce(CAST(TeamEmail AS VARCHAR), '') AS TeamEmail, coalesce(CAST(Campaign AS VARCHAR), '') AS Campaign, coalesce(CAST(PaymentSource AS VARCHAR), '') AS PaymentSource, coalesce(CAST(PaymentEmail AS VARCHAR), '') AS PaymentEmail, coalesce(CAST(PaymentDetails AS VARCHAR), '') AS PaymentDetails, coalesce(CAST(CGMIdentifier AS VARCHAR), '') AS CGMIdentifier, coalesce(CAST(CGMDID AS VARCHAR), '') AS CGMDID, coalesce(CAST(ECPIdentifier AS VARCHAR), '') AS ECPIdentifier, coalesce(CAST(ECPDID AS VARCHAR), '') AS ECPDID, coalesce(CAST(BGMIdentifier AS VARCHAR), '') AS BGMIdentifier, coalesce(CAST(BGMDID AS VARCHAR), '') AS BGMDID, coalesce(CAST(MAIdentifier AS VARCHAR), '') AS MAIdentifier, coalesce(CAST(MADID AS VARCHAR), '') AS MADID, coalesce(CAST(Notes AS VARCHAR), '') AS Notes, coalesce(CAST(Active AS VARCHAR), '') AS Active FROM center_profiles
